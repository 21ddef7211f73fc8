SELECT * FROM saved_models
