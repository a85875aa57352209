"""Pattern mining on listening data: related artists, artist communities, song transitions and similar accounts."""
