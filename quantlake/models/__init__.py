"""Next-bar models trained on the feature table with Spark MLlib."""
