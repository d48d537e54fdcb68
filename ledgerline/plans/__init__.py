"""Jobs and reports built from the sources and operators."""
