"""Customer, order and product models: segmentation, prediction, imputation and forecasting."""
