"""DataFrame -> DataFrame operators for the funnel star and its marts."""
