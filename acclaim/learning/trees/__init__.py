"""Decision trees and random forests for workloads where MLlib's implementations do not scale.

MLlib stores a bin for every feature of every row, which rules out full-vocabulary features. It keeps all nodes in one
process, which rules out deep forests on large datasets. It also fits one model at a time, whereas a hyperparameter
search should share passes across all folds, depths and forest sizes. See `growth` for the training algorithm used here.
"""
