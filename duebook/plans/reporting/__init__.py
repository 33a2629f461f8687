"""Jobs that build, publish and republish the daily resolution report."""
