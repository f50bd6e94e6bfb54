"""Notice templates for common licenses. All text is taken from the licenses' public notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a license notice. ``license`` is the SPDX identifier, where one exists."""

    license: str
    category: str
    text: str


PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"

_NOTICES = [
    Template("LicenseRef-all-rights-reserved", RESTRICTED, "All rights reserved."),
    Template("MIT", PERMISSIVE, "under the MIT License"),
    Template("MIT", PERMISSIVE, "under the terms of the MIT License"),
    Template(
        "MIT",
        PERMISSIVE,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "Apache-2.0", PERMISSIVE, "Licensed under the Apache License, Version 2.0"
    ),
    Template("Apache-2.0", PERMISSIVE, "Apache License, Version 2.0, January 2004"),
    Template(
        "BSD-2-Clause",
        PERMISSIVE,
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    Template(
        "BSD-3-Clause",
        PERMISSIVE,
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    Template(
        "ISC",
        PERMISSIVE,
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template(
        "Unlicense",
        PERMISSIVE,
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("CC0-1.0", PERMISSIVE, "CC0 1.0 Universal"),
    Template(
        "MPL-2.0",
        COPYLEFT,
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
]

# The GNU licenses with their versions, and the Creative Commons licenses with their full names.
_GNU = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
_GNU_WORDINGS = (
    "licensed under the {name}, version {version}",
    "under the terms of the {name} as published by the Free Software Foundation, "
    "either version {version} of the License",
)
_CREATIVE_COMMONS = {
    "BY": ("Attribution", PERMISSIVE),
    "BY-SA": ("Attribution-ShareAlike", COPYLEFT),
    "BY-ND": ("Attribution-NoDerivatives", RESTRICTED),
    "BY-NC": ("Attribution-NonCommercial", RESTRICTED),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", RESTRICTED),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", RESTRICTED),
}

_NOTICES += [
    Template(
        f"{short_name}-{float(version)}",
        COPYLEFT,
        wording.format(name=name, version=version),
    )
    for short_name, (name, versions) in _GNU.items()
    for version in versions
    for wording in _GNU_WORDINGS
]
_NOTICES += [
    Template(f"CC-{short_name}-{version}", category, wording)
    for short_name, (name, category) in _CREATIVE_COMMONS.items()
    for version in ("3.0", "4.0")
    for wording in (f"CC {short_name} {version}", f"Creative Commons {name} {version}")
]
_SPDX_TAGS = [
    Template(name, category, f"SPDX-License-Identifier: {name}")
    for name, category, _ in _NOTICES[1:]
]

TEMPLATES = tuple(dict.fromkeys(_NOTICES + _SPDX_TAGS))
