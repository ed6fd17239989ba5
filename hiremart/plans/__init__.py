"""Jobs that build and publish the warehouse: load, clean, build, check and export."""
