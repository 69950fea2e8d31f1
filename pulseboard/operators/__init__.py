"""DataFrame operators of the pulse survey: metrics, organisation view, directory, check-ins,
registrations, maintenance, reminders, forecasts and risk scores."""
