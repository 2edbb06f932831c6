"""Writers for the text and columnar outputs."""
