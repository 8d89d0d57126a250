"""DataFrame operators of the order-cleaning job."""
