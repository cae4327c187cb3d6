"""Query plans that compose the operators to decide which users receive which reminders."""
