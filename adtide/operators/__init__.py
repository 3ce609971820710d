"""DataFrame-to-DataFrame jobs over the ad log and its side inputs."""
