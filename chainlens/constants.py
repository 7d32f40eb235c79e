"""Fixed values of the Ethereum data model.

Hex values are lower case with a ``0x`` prefix.
"""

# Keccak-256 digests of the standard event signatures (topic 0 of a log).
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"  # Transfer(address,address,uint256)
APPROVAL_TOPIC = "0x8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925"  # Approval(address,address,uint256)
SWAP_TOPIC = "0xc42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67"  # Swap(address,address,int256,int256,uint160,uint128,int24)

# Mainnet contracts the original indexer was configured for.
MAINNET_USDC = "0xa0b86991c6218b36c1d19d4a2e9eb0ce3606eb48"  # USDC, 6 decimals
MAINNET_USDC_WETH_POOL = "0x88e6a0c2ddd26feeb64f039a2c41296fcb3f5640"  # Uniswap V3 USDC/WETH 0.05%

# Contracts of the deployment the bundled jobs index (the stable token is the hot key).
STABLE_TOKEN = "0x25b3b5f71d2209b308c82f53e52378331409fcc5"  # 6 decimals
WRAPPED_TOKEN = "0x25c8f0fe5d30e8d61a3b57136c4aa2fda2acd609"  # 18 decimals
STABLE_WRAPPED_POOL = "0xe4c853efc7e3bfa7ed079c450d0e8a889479d3ab"  # token0 = stable, token1 = wrapped

ZERO_ADDRESS = "0x" + "00" * 20

# Ledger entry names of the two loads.
TRANSFERS_LOAD = "erc20_transfers"
SWAPS_LOAD = "uniswap_v3_swaps"

# Token-pair spellings of the stable/wrapped pair in DEX trade tables.
STABLE_WRAPPED_PAIRS = ("USDC-WETH", "WETH-USDC")

# Page size of relational inserts, as in the original loader.
JDBC_PAGE_ROWS = 5000
