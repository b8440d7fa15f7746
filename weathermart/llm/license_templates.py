"""Text templates for detecting licence statements in documents."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A labelled licence text, matched word for word if ``exact`` and fuzzily otherwise."""

    label: str
    text: str
    exact: bool = False


BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT license", exact=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", exact=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", exact=True),
)

# Short phrases need an exact match, since changing one word could name a different licence.
PHRASES = (
    LicenseTemplate("gpl-2", "GNU General Public License, version 2", exact=True),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3", exact=True),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", exact=True),
    LicenseTemplate("agpl-3", "GNU Affero General Public License", exact=True),
    LicenseTemplate("mpl-2", "Mozilla Public License Version 2.0", exact=True),
    LicenseTemplate("cc-by", "CC BY 4.0", exact=True),
    LicenseTemplate("cc-by-sa", "CC BY-SA", exact=True),
    LicenseTemplate("cc-by-nd", "CC BY-ND", exact=True),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", exact=True
    ),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike", exact=True),
    LicenseTemplate("cc0", "CC0 1.0 Universal", exact=True),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT", exact=True),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0", exact=True),
    LicenseTemplate("all-rights-reserved", "All rights reserved", exact=True),
)

# The opening text of each standard licence notice, as published.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to"
        " copy, modify, publish, use, compile, sell, or distribute this software",
    ),
    *(
        LicenseTemplate(
            f"gpl-{version}",
            "This program is free software: you can redistribute it and/or modify it under the"
            " terms of the GNU General Public License as published by the Free Software Foundation,"
            f" either version {version} of the License, or (at your option) any later version",
        )
        for version in (2, 3)
    ),
)

TEMPLATES = (*BASE_PHRASES, *PHRASES, *NOTICES)
