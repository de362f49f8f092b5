"""manyfold: binary classification over many tabular datasets at once, as Spark jobs.

A competition folder holds many datasets with different columns. manyfold ingests
them into one keyed table, infers column roles, imputes, scales and encodes
features, cuts stratified splits and folds, trains boosted trees, forests and small
networks, combines them, scores submissions and reports exact ROC AUC per dataset.
Every dataset is a value of the ``dataset`` key, so one Spark job serves all of them.
"""

__version__ = "0.1.0"
