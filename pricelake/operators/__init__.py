"""DataFrame-to-DataFrame operators over survey lines, the star and its views."""
