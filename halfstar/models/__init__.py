"""Rating models: fitting, tuning and evaluation."""
