from hypothesis import HealthCheck, settings

# Generate deterministic examples and disable timing checks so results do not depend on machine load.
settings.register_profile(
    "steady",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")
