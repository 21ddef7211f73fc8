"""Topic modelling for large text collections on Apache Spark."""

import sys

from pyspark import cloudpickle

from topicloom.config import RunConfig
from topicloom.functions.text import Tokenizer
from topicloom.model import TopicModel, Vocabulary

__all__ = ["RunConfig", "Tokenizer", "TopicModel", "Vocabulary"]

# Pickle task code by value so executors need NumPy and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
