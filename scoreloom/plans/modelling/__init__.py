"""Jobs that fit models to loan outcomes."""
