"""Record linkage for songs, artists and logged-out events that exact join keys fail to match."""
