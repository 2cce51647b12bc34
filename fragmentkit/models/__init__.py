"""Models trained on the tables: rating biases, recommendations, name-based category prediction, and regions."""
