"""The few NumPy routines that run inside tasks, each on one bounded Arrow batch or group."""
