"""Business reports. Each takes a `Model`, which applies the viewer's filters and access rights."""
