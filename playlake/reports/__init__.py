"""Dashboard metrics and reports on audience, subscriptions, sessions and playback."""
