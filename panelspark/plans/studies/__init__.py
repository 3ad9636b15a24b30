"""Modelling studies: classifiers, tuning, anomaly detection, clustering and mixed effects."""
