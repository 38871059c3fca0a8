"""Tables that imports write to, in the Spark catalog or in a relational database."""
