"""The star schema: typed staging views, dimensions and facts."""
