"""Domain pipelines composed from the operators, as DataFrame -> DataFrame transforms."""
