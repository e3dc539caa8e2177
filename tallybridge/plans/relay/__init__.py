"""The queue of requests relayed between servers, with its server registry and schedules."""
