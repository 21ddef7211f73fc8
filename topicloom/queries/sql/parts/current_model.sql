SELECT * FROM saved_models WHERE model_name = 'current'
