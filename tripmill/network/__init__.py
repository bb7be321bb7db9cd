"""Graph analyses of the network of routes between zones."""
