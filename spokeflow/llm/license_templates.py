"""Standard licence notice templates, in their official wording or as used on web pages."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One variant of a notice's text, with its SPDX identifier and licence family."""

    license: str
    family: str
    text: str


_SOFTWARE_NOTICES = {
    ("Apache-2.0", "permissive"): (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy"
        " of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "permissive"): (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Distributed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("BSD-2-Clause", "permissive"): (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    ("BSD-3-Clause", "permissive"): (
        "nor the names of its contributors may be used to endorse or promote products derived"
        " from this software without specific prior written permission",
    ),
    ("ISC", "permissive"): (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies",
    ),
    ("MPL-2.0", "copyleft"): (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    ("Unlicense", "public domain"): (
        "This is free and unencumbered software released into the public domain",
    ),
    ("CC0-1.0", "public domain"): (
        "CC0 1.0 Universal",
        "This work is marked with CC0 1.0",
    ),
    ("LicenseRef-All-Rights-Reserved", "restricted"): ("All rights reserved",),
}

_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_GNU_NOTICES = (
    "licensed under the GNU {name}, version {version}",
    "under the terms of the GNU {name} as published by the Free Software Foundation, either"
    " version {version} of the License",
)

_CREATIVE_COMMONS_LICENSES = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "restricted"),
    "BY-NC": ("Attribution-NonCommercial", "restricted"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "restricted"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "restricted"),
}
_CREATIVE_COMMONS_NOTICES = (
    "Licensed under CC {code} 4.0",
    "Creative Commons {name} 4.0 International",
)

STANDARD_TEMPLATES = (
    *(
        LicenseTemplate(license, family, text)
        for (license, family), texts in _SOFTWARE_NOTICES.items()
        for text in texts
    ),
    *(
        LicenseTemplate(license, "copyleft", notice.format(name=name, version=version))
        for license, (name, version) in _GNU_LICENSES.items()
        for notice in _GNU_NOTICES
    ),
    *(
        LicenseTemplate(f"CC-{code}-4.0", family, notice.format(code=code, name=name))
        for code, (name, family) in _CREATIVE_COMMONS_LICENSES.items()
        for notice in _CREATIVE_COMMONS_NOTICES
    ),
)
