"""Jobs that serve requests and export data to downstream systems."""
