"""Models trained on historical events: delay risk, delay length, demand, stock-outs and sourcing."""
