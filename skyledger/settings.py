"""Fail-fast validation of required job settings."""


class MissingSettingError(ValueError):
    """Raised when a required job setting is missing."""


def require_settings(**settings: str | None) -> None:
    """Raise `MissingSettingError` listing any settings that are missing or blank."""
    missing = [name for name, value in settings.items() if not (value or "").strip()]
    if missing:
        raise MissingSettingError(f"missing setting: {', '.join(missing)}")
