"""DataFrame -> DataFrame operators of the order-quality domain."""
