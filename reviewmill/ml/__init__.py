"""Classifiers over the wide feature table: preprocessing, training, tuning and scoring."""
