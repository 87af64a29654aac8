"""Binary classifiers, ensembles and model selection.

Every learner trains one model per *trial*, such as a cross-validation fold. Where possible, all trials share the
same passes over the data. See `trials` and `base`.
"""
