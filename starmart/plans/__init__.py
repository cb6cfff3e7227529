"""Storage-independent definitions of the star schema: the calendar, dimensions and facts."""
