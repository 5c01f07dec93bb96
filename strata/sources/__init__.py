"""Extract files in, layer tables out."""
