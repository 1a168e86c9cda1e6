"""Models for calorie regression, sport classification, segmentation, forecasts and abuse scores."""
