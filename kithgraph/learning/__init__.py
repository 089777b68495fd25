"""Machine learning models for the social graph, with DataFrame-based features and distributed training."""
