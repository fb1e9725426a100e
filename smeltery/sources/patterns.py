"""Glob matching compatible with Spark's file sources, for file listings built on executors."""

import re
from fnmatch import fnmatchcase

_WILDCARD_PATTERN = re.compile(r"[*?\[{\\]")
_BRACE_PATTERN = re.compile(r"(?<!\\)\{([^{}]*)\}")


def split_pattern(path: str) -> tuple[str, str]:
    """Split a path into a base path and a glob pattern at the first segment with a wildcard."""
    if not (wildcard := _WILDCARD_PATTERN.search(path)):
        return path, ""
    split_index = path.rfind("/", 0, wildcard.start()) + 1
    return path[:split_index], path[split_index:]


class FileFilter:
    """Match files by `name_pattern`, and by `path_pattern` on their path or an ancestor folder.

    Path patterns support `*`, `?`, `[a-c]`, `[^a]`, `{a,b}` and backslash escapes.
    """

    def __init__(self, name_pattern: str = "*", path_pattern: str = ""):
        self._name_pattern = name_pattern
        self._paths = [_names(pattern) for pattern in _expand_braces(path_pattern)]

    def enters(self, folder: str) -> bool:
        return any(
            all(map(fnmatchcase, folder.split("/"), pattern)) for pattern in self._paths
        )

    def takes(self, file: str) -> bool:
        segments = file.split("/")
        return fnmatchcase(segments[-1], self._name_pattern) and any(
            len(segments) >= len(pattern) and all(map(fnmatchcase, segments, pattern))
            for pattern in self._paths
        )


def _expand_braces(pattern: str) -> list[str]:
    if not (match := _BRACE_PATTERN.search(pattern)):
        return [pattern]
    prefix = pattern[: match.start()]
    suffix = pattern[match.end() :]
    return [
        expanded
        for option in match[1].split(",")
        for expanded in _expand_braces(prefix + option + suffix)
    ]


def _names(pattern: str) -> list[str]:
    """Split a glob pattern into path segments in `fnmatch` syntax."""
    fnmatch_pattern = re.sub(r"\\(.)", r"[\1]", pattern.replace("[^", "[!"))
    return [segment for segment in fnmatch_pattern.split("/") if segment]
