"""Validate YAML configuration and report the location of errors."""

import inspect
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any, TypeVar

import yaml

from smeltery.errors import SmelteryError, SpecError

_Built = TypeVar("_Built")

_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")


def as_mapping(config: object) -> dict[str, Any]:
    if not isinstance(config, Mapping):
        raise SpecError(f"expected keys with values, found {type(config).__name__}")
    return dict(config)


def validate_keys(
    settings: dict[str, Any], allowed: Iterable[str], required: Iterable[str]
) -> None:
    if unknown := settings.keys() - allowed:
        raise SpecError(f"unknown key {', '.join(sorted(map(str, unknown)))}")
    if missing := set(required) - settings.keys():
        raise SpecError(f"missing key {', '.join(sorted(missing))}")


def build_from_config(factory: Callable[..., _Built], config: object) -> _Built:
    """Call a class or function with the config entries as keyword arguments."""
    settings = as_mapping(config)
    parameters = inspect.signature(factory).parameters
    required = [
        name for name, param in parameters.items() if param.default is param.empty
    ]
    validate_keys(settings, parameters, required)
    return factory(**settings)


def substitute_variables(config: Any, variables: Mapping[str, str]) -> Any:
    """Substitute `${name}` placeholders in string values, recursing into nested mappings."""

    def resolve_placeholder(placeholder: re.Match[str]) -> str:
        if placeholder[1] not in variables:
            raise SpecError(f"no value is given for the variable {placeholder[1]!r}")
        return str(variables[placeholder[1]])

    if isinstance(config, Mapping):
        return {
            key: substitute_variables(value, variables) for key, value in config.items()
        }
    return (
        _PLACEHOLDER.sub(resolve_placeholder, config)
        if isinstance(config, str)
        else config
    )


@contextmanager
def located(place: str) -> Iterator[None]:
    """Re-raise configuration errors as `SpecError`, prefixing the message with their location."""
    try:
        yield
    except (SmelteryError, ValueError, yaml.YAMLError) as error:
        raise SpecError(f"{place}: {error}") from error
