"""Jobs composed from the operators: warehouse loads, views, reports and data checks."""
