"""Default license names and notice templates for license scans."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Notice text for the license `label`. Licenses whose notices differ by only a few words share a `family`."""

    label: str
    family: str
    text: str


# Maps each phrase that names a license to its label.
LICENSE_NAME_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Each license's recommended notice wording and its most distinctive sentences.
_GNU_NAMES = {"gpl": "General", "lgpl": "Lesser General", "agpl": "Affero General"}
_GNU_VERSIONS = {"gpl": ("2", "3"), "lgpl": ("2.1", "3"), "agpl": ("3",)}
_GNU_NOTICES = (
    "licensed under the GNU {name} Public License, version {version}",
    "you can redistribute it and/or modify it under the terms of the GNU {name} Public License"
    " as published by the Free Software Foundation, either version {version} of the License",
)
_CREATIVE_COMMONS_NAMES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_NOTICES = (
    "licensed under CC {code} 4.0",
    "Creative Commons {name} 4.0 International License",
)
_OTHER_NOTICES = {
    "apache-2.0": ("Licensed under the Apache License, Version 2.0",),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the Software), to deal in the Software without restriction",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
        " is hereby granted",
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "cc0-1.0": ("CC0 1.0 Universal",),
    "all-rights-reserved": ("All rights reserved",),
}

TEMPLATES = (
    *(
        LicenseTemplate(
            f"{code}-{float(version)}", "gnu", notice.format(name=name, version=version)
        )
        for code, name in _GNU_NAMES.items()
        for version in _GNU_VERSIONS[code]
        for notice in _GNU_NOTICES
    ),
    *(
        LicenseTemplate(
            f"cc-{code}-4.0", "commons", notice.format(code=code, name=name)
        )
        for code, name in _CREATIVE_COMMONS_NAMES.items()
        for notice in _CREATIVE_COMMONS_NOTICES
    ),
    *(
        LicenseTemplate(label, label, notice)
        for label, notices in _OTHER_NOTICES.items()
        for notice in notices
    ),
)
