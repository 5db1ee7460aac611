"""Clean, filter, join and publish the catalogue's track listings and chart entries."""
