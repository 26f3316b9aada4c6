"""Generic DataFrame transformations that work on any panel dataset, regardless of its column names."""
