"""Trip-level analyses of demand, routes, speeds and the fleet."""
