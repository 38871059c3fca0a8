"""Value-level helpers. Most return Spark SQL expression strings, so a whole mapping compiles to one projection."""
