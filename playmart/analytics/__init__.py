"""Business reports on songs, artists, listeners, sessions and traffic."""
