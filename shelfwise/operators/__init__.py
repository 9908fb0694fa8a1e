"""DataFrame -> DataFrame operators of the category decision jobs."""
