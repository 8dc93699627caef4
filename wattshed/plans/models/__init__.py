"""Modelling jobs: customer classification, usage segmentation, forecasting and imputation of missing days."""
