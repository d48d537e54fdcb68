"""DataFrame -> DataFrame operators of the sales flow."""
