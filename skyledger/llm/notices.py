"""Default notice templates for licence detection."""

from typing import NamedTuple


class Notice(NamedTuple):
    """The standard wording of a notice, with its required key phrases in square brackets.

    A match must contain every key phrase and at least `least_score` of the total term weight.
    """

    label: str
    wording: str
    least_score: float = 0.0


# The four common licence families. Any mention of the name matches, regardless of context.
FAMILIES = (
    Notice("gpl", "licensed under the [GNU General Public License]"),
    Notice("apache", "licensed under the [Apache License]"),
    Notice("cc-by", "licensed under [CC BY]"),
    Notice("mit", "released under the [MIT License]"),
)

# Versions of those families, and the standard headers or opening words of well-known licences.
VERSIONS = (
    Notice("gpl-2.0", "licensed under the [GNU General Public License, version 2]"),
    Notice("gpl-3.0", "licensed under the [GNU General Public License, version 3]"),
    *(
        Notice(
            f"gpl-{version}.0",
            "you can redistribute it and/or modify it under the terms of the [GNU General Public"
            f" License] as published by the Free Software Foundation, either [version {version}]"
            " of the License",
            0.5,
        )
        for version in (2, 3)
    ),
    Notice("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    Notice("agpl", "under the terms of the [GNU Affero General Public License]"),
    Notice("gfdl", "under the terms of the [GNU Free Documentation License]"),
    Notice("apache-2.0", "Licensed under the [Apache License], [Version 2.0]"),
    Notice("mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
    Notice("epl", "made available under the terms of the [Eclipse Public License]"),
    Notice("cc-by", "licensed under a [Creative Commons Attribution] license"),
    Notice("cc-by-sa", "licensed under [CC BY-SA]"),
    Notice(
        "cc-by-sa", "licensed under a [Creative Commons Attribution-ShareAlike] license"
    ),
    Notice("cc-by-nd", "licensed under [CC BY-ND]"),
    Notice("cc-by-nc", "licensed under [CC BY-NC]"),
    Notice(
        "cc-by-nc",
        "licensed under a [Creative Commons Attribution-NonCommercial] license",
    ),
    Notice("cc0", "dedicated to the public domain under [CC0 1.0]"),
    Notice(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " [without restriction]",
        0.7,
    ),
    Notice(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are"
        " permitted] provided that the following conditions are met",
        0.7,
    ),
    Notice(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with"
        " or without fee] is hereby granted",
        0.7,
    ),
    Notice(
        "unlicense",
        "[free and unencumbered software] released into the [public domain]",
        0.7,
    ),
    Notice("all-rights-reserved", "[All rights reserved]"),
)

NOTICES = FAMILIES + VERSIONS
