"""Models for load and grade prediction, forecasting and segmentation."""
