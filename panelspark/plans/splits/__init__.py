"""Jobs that split the data for training and evaluation."""
