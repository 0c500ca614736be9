"""Rating predictors that train on valid (``user_id``, ``item_id``, ``rating``) rows and return DataFrames."""
