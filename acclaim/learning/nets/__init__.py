"""Fully connected neural networks with ReLU activations and L2 regularisation, which MLlib's perceptron lacks."""
