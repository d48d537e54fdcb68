"""Readers of the landing feeds, the rate table and the layers, and the layer writers."""
