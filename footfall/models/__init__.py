"""Jobs that train models on traffic data. Predictive jobs hold out later data and write a `quality` report."""
