"""Jobs that resolve, aggregate and audit customer hierarchies."""
