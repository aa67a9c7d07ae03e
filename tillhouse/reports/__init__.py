"""Business reports: functions that take shop tables and return a DataFrame."""
