"""The cart-to-purchase model: features, training, scoring and monitoring."""
