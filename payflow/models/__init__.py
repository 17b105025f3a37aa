"""Models trained on the feeds.

Each model module provides ``train_and_evaluate(feed, folder)``, which saves the model and its
evaluation metrics to a new folder, and ``apply_saved(feed, folder)``, which applies it to new data.
"""
