"""CLI entry point: run ``python -m topicloom`` or pass this file to ``spark-submit``."""

from topicloom.cli import main

if __name__ == "__main__":
    main()
