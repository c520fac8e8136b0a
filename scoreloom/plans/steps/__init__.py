"""Jobs that expose the intermediate scoring steps, for auditing how a value was derived."""
